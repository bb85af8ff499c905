-- uses: period_close, previous_period_close
SELECT '202409' AS dt_ref, * EXCLUDE (column_count) FROM period_close WHERE destination <> 'snapshot'
UNION ALL
SELECT '202406', * EXCLUDE (column_count) FROM previous_period_close WHERE destination <> 'snapshot'
