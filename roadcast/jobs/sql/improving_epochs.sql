-- uses: training_curves
SELECT
    run_id,
    epoch_no,
    test_loss,
    min(test_loss) OVER (
        PARTITION BY run_id ORDER BY epoch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS previous_best
FROM training_curves
WHERE test_loss IS NOT NULL
QUALIFY previous_best IS NULL OR test_loss < previous_best
