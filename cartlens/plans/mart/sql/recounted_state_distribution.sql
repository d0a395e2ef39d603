-- uses: fct_state_distribution
SELECT * FROM fct_state_distribution
