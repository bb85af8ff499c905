"""Generic DataFrame operators. They contain no project or company logic and assume that any key may be skewed."""
