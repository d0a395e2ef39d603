-- uses: fct_reviews
SELECT * FROM fct_reviews WHERE review_score_desc IS NOT NULL
