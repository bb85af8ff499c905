"""Models fitted to the portfolio. Predictive models train only on earlier contracts, with later ones as a holdout."""

# MLlib requires an iteration limit. This one is large enough that fitting stops only on convergence.
UNBOUNDED_MAX_ITER = 2**31 - 1
