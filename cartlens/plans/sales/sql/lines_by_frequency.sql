-- uses: gap_filled_lines
SELECT
    *,
    unnest(['WEEKLY', 'MONTHLY']) AS frequency,
    unnest([observation_week, observation_month]) AS period_end_date
FROM gap_filled_lines
