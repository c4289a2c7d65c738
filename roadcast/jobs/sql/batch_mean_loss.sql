-- uses: slot_errors
WITH losses AS (
    SELECT station_id, split_name, batch_no, avg((miss / span) ** 2) AS loss, count(*) AS size
    FROM slot_errors
    WHERE idx >= 24
    GROUP BY ALL
)
SELECT
    station_id,
    split_name,
    count(*) AS batches,
    avg(loss) AS batch_loss,
    sum(loss * size) / sum(size) AS sample_loss
FROM losses
GROUP BY ALL
