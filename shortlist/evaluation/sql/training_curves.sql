SELECT run_id, step // 100 AS step_bin,
    count(*) FILTER (NOT isnan(val_loss_epoch)) AS n_losses,
    avg(val_loss_epoch) FILTER (NOT isnan(val_loss_epoch)) AS val_loss,
    avg(m.val_accuracy) FILTER (NOT isnan(m.val_accuracy)) AS val_accuracy
FROM training_metrics m
WHERE NOT isnan(val_loss_epoch) OR NOT isnan(m.val_accuracy)
GROUP BY run_id, step_bin
