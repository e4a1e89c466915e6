-- The rows of the table "scores", once for each category that admits them.
SELECT 'best_overall' AS category, rating_score AS score, * FROM scores WHERE is_best_overall
UNION ALL SELECT 'hot_right_now', velocity_score, * FROM scores WHERE is_hot_right_now
UNION ALL SELECT 'hidden_gem', hidden_gem_score, * FROM scores WHERE is_hidden_gem
UNION ALL SELECT 'new_spot', rating_score, * FROM scores WHERE is_new_spot
