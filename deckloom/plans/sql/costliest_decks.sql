SELECT (row_number() OVER (ORDER BY avg_cmc DESC, deck_id))::INTEGER AS place,
       deck_id, avg_cmc, dominant_type, main_tribe
FROM deck_stats
QUALIFY place <= 5
