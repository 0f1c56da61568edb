"""DuckDB SQL equivalents of the training log queries. Stateful rules use recursive CTEs."""

from fitloom.plans.common_sql import nan_to_null

LATEST_EPOCHS_CTE = """
epochs AS (
    FROM epoch_logs
    QUALIFY row_number() OVER (PARTITION BY run_id, stage, epoch ORDER BY logged_at DESC) = 1
)"""

JOINED_STAGES = f"""
WITH {LATEST_EPOCHS_CTE}
SELECT run_id, CAST(row_number() OVER run - 1 AS INTEGER) AS step, stage, epoch,
       {nan_to_null("COLUMNS('loss|accuracy')")},
       coalesce(lead(stage) OVER run <> stage, false) AS is_boundary
FROM epochs WINDOW run AS (PARTITION BY run_id ORDER BY stage, epoch)
"""

BEST_CHECKPOINTS = f"""
WITH {LATEST_EPOCHS_CTE},
saves AS (
    FROM epochs WHERE isfinite(val_loss)
    QUALIFY val_loss < coalesce(min(val_loss) OVER (
        PARTITION BY run_id ORDER BY stage, epoch
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'inf')
)
SELECT run_id, CAST(row_number() OVER run AS INTEGER) AS save_no, stage, epoch, val_loss,
       lead(epoch) OVER run IS NULL AS is_final
FROM saves WINDOW run AS (PARTITION BY run_id ORDER BY stage, epoch)
"""

EARLY_STOPPING = f"""
WITH RECURSIVE {LATEST_EPOCHS_CTE},
ruled AS (
    SELECT run_id, stage, epoch,
           row_number() OVER (PARTITION BY run_id, stage ORDER BY epoch) AS place,
           unnest(['loss_5', 'loss_8', 'auc_5', 'auc_50']) AS rule,
           unnest([5, 8, 5, 50]) AS patience,
           unnest([val_loss, val_loss, -val_auc, -val_auc]) AS cost
    FROM epochs
),
replay AS (
    SELECT DISTINCT run_id, stage, rule, 0 AS place, 0 AS wait, CAST('inf' AS DOUBLE) AS best,
           CAST(NULL AS INTEGER) AS best_epoch, CAST(NULL AS INTEGER) AS stop_epoch
    FROM ruled
    UNION ALL
    SELECT run_id, stage, rule, place, waited, if(gains, cost, best), if(gains, epoch, best_epoch),
           if(waited = patience, epoch, NULL)
    FROM (
        SELECT ruled.*, best, best_epoch, coalesce(isfinite(cost) AND cost < best, false) AS gains,
               CASE WHEN cost IS NULL THEN wait WHEN gains THEN 0 ELSE wait + 1 END AS waited
        FROM replay JOIN ruled USING (run_id, stage, rule)
        WHERE ruled.place = replay.place + 1 AND stop_epoch IS NULL
    )
)
SELECT run_id, stage, rule, stop_epoch, best_epoch,
       nullif(best, 'inf') * if(rule LIKE 'auc%', -1, 1) AS best_value
FROM replay QUALIFY place = max(place) OVER (PARTITION BY run_id, stage, rule)
"""

PLATEAU_RATES = f"""
WITH RECURSIVE {LATEST_EPOCHS_CTE},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, stage ORDER BY epoch) AS place FROM epochs
),
replay AS (
    SELECT DISTINCT run_id, stage, unnest([3, 4]) AS patience, 0 AS place, 0 AS epoch, 0 AS wait,
           CAST('inf' AS DOUBLE) AS best, if(stage = 1, 1e-3, 1e-5) AS rate, false AS reduced
    FROM placed
    UNION ALL
    SELECT run_id, stage, patience, place, epoch, waited % patience, if(gains, val_loss, best),
           if(reduced, rate / 2, rate), waited = patience
    FROM (
        SELECT placed.*, patience, best, rate, reduced,
               coalesce(isfinite(val_loss) AND val_loss < best - 1e-4, false) AS gains,
               CASE WHEN val_loss IS NULL THEN wait WHEN gains THEN 0 ELSE wait + 1 END AS waited
        FROM replay JOIN placed USING (run_id, stage) WHERE placed.place = replay.place + 1
    )
)
SELECT run_id, stage, epoch, patience, rate, reduced FROM replay WHERE place > 0
"""
