-- uses: rollup_variants
SELECT * EXCLUDE (zero_filled) FROM rollup_variants WHERE NOT zero_filled
