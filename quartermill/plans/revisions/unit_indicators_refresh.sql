-- uses: unit_indicators_on_arrivals_20241106, unit_indicators_on_arrivals_99991231
SELECT 0 AS refresh_no, * FROM unit_indicators_on_arrivals_20241106
UNION ALL SELECT 1, * FROM unit_indicators_on_arrivals_99991231
