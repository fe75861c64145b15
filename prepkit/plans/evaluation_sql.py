"""Expected-result SQL of the evaluation jobs, in DuckDB's dialect."""

SEQUENCE_ACCURACY_SQL = """
WITH r AS (
  SELECT model_name, len(target_ids) AS positions,
         list_sum(list_transform(generate_series(1, len(target_ids)),
                  lambda i: CASE WHEN i <= len(predicted_ids) AND predicted_ids[i] = target_ids[i] THEN 1 ELSE 0 END))
           AS hits,
         len(list_filter(target_rank, lambda x: x <= 5)) AS top5,
         len(target_logprob) AS lpn, list_sum(target_logprob) AS lps, len(predicted_ids) AS len_p
  FROM decoded_lines)
SELECT model_name, count(*) AS rows, sum(positions) AS positions,
       sum(coalesce(hits, 0)) / nullif(sum(positions), 0) AS accuracy,
       sum(top5) / nullif(sum(positions), 0) AS accuracy_top5,
       CASE WHEN sum(positions) = 0 THEN NULL ELSE avg(CASE WHEN coalesce(hits, 0) = positions
            AND positions = len_p THEN 1.0 ELSE 0.0 END) END AS accuracy_per_sequence,
       sum(coalesce(lps, 0)) / nullif(sum(lpn), 0) AS neg_log_perplexity
FROM r
GROUP BY model_name
"""

TRIAL_FINAL_REPORTS_SQL = """
SELECT study_id, trial_id, step, objective, params.learning_rate AS learning_rate,
       params.num_hidden_layers AS num_hidden_layers, params.hidden_size AS hidden_size,
       params.attention_dropout AS attention_dropout, reports,
       objective IS NULL OR isnan(objective) AS failed
FROM (SELECT *, row_number() OVER (PARTITION BY study_id, trial_id ORDER BY step DESC, reported_at DESC,
                                   report_id DESC) AS rn,
             count(DISTINCT report_id) OVER (PARTITION BY study_id, trial_id) AS reports
      FROM trial_reports) t
WHERE rn = 1
"""

BEST_TRIALS_SQL = f"""
WITH f AS (SELECT t.*, r.goal FROM ({TRIAL_FINAL_REPORTS_SQL}) t
           JOIN (SELECT DISTINCT study_id, trial_id, goal FROM trial_reports) r USING (study_id, trial_id)),
b AS (SELECT *, row_number() OVER (PARTITION BY study_id ORDER BY
             CASE WHEN goal = 'MAXIMIZE' THEN objective ELSE -objective END DESC,
             CAST(trial_id AS DECIMAL(38, 0))) AS rn
      FROM f WHERE NOT failed),
c AS (SELECT study_id, count(*) AS trials, sum(CASE WHEN failed THEN 1 ELSE 0 END) AS failed FROM f GROUP BY study_id)
SELECT c.study_id, b.trial_id, b.step, b.objective, b.learning_rate, b.num_hidden_layers, b.hidden_size,
       b.attention_dropout, c.trials, CAST(c.failed AS BIGINT) AS failed
FROM c LEFT JOIN b ON b.study_id = c.study_id AND b.rn = 1
"""
