-- uses: unit_indicators, previous_unit_indicators
SELECT * FROM previous_unit_indicators
UNION ALL
SELECT * FROM unit_indicators
