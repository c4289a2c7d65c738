WITH latest AS (
    SELECT run_id, epoch_no, metric_tag, if(isfinite(metric_value), metric_value, NULL) AS amount
    FROM training_logs
    QUALIFY row_number() OVER (
        PARTITION BY run_id, metric_tag, epoch_no ORDER BY logged_at DESC
    ) = 1
)
SELECT
    run_id,
    epoch_no,
    max(amount) FILTER (metric_tag = 'Loss/Train') AS train_loss,
    max(amount) FILTER (metric_tag = 'Loss/Test') AS test_loss,
    max(amount) FILTER (metric_tag = 'MAE/Test') AS mae,
    max(amount) FILTER (metric_tag = 'R2/Test') AS r2,
    printf('%.6f', test_loss) AS test_loss_text,
    printf('%.4f', mae) AS mae_text
FROM latest
GROUP BY run_id, epoch_no
