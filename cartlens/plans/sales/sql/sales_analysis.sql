-- uses: report_variants
SELECT * EXCLUDE (zero_filled) FROM report_variants WHERE NOT zero_filled
