WITH per_class AS (
    SELECT true_label AS entry, decks AS hits,
           (SELECT sum(decks) FROM confusion_matrix WHERE predicted_label = own.true_label) AS guesses,
           (SELECT sum(decks) FROM confusion_matrix WHERE true_label = own.true_label) AS support
    FROM confusion_matrix AS own
    WHERE true_label = predicted_label
), scores AS (
    SELECT entry, support,
           hits / greatest(guesses, 1) AS p,
           hits / greatest(support, 1) AS r,
           if(p + r = 0, 0, 2 * p * r / (p + r)) AS f,
           support / greatest(sum(support) OVER (), 1) AS weight,
           hits / greatest(sum(support) OVER (), 1) AS share_right
    FROM per_class
)
SELECT entry, p AS precision_score, r AS recall_score, f AS f1_score, support::BIGINT AS support FROM scores
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM scores
UNION ALL
SELECT 'weighted avg', sum(weight * p), sum(weight * r), sum(weight * f), sum(support)::BIGINT FROM scores
UNION ALL
SELECT 'accuracy', sum(share_right), sum(share_right), sum(share_right), sum(support)::BIGINT FROM scores
