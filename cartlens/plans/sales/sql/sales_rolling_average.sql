-- uses: sales_analysis_zero_filled
SELECT
    * EXCLUDE (cents, weeks),
    sign(cents) * ((2 * abs(cents) + weeks) // (2 * weeks)) / 100 AS total_value_rolled
FROM (
    SELECT
        own.period_end_date, frequency, category, seller, own.total_value,
        sum(round(recent.total_value * 100)::BIGINT) AS cents,
        count(*) AS weeks
    FROM sales_analysis_zero_filled AS own
    JOIN sales_analysis_zero_filled AS recent USING (frequency, category, seller)
    WHERE frequency = 'WEEKLY' AND own.period_end_date - recent.period_end_date BETWEEN 0 AND 22
    GROUP BY ALL
)
