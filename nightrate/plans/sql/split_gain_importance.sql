WITH cuts AS (
    SELECT
        run_id, recipe, tree_no, split_part(node.cut_column, '=', 1) AS feature,
        l.n_rows * r.n_rows / (l.n_rows + r.n_rows) * pow(l.mean_price - r.mean_price, 2) AS gain
    FROM study_nodes AS node
    JOIN (SELECT * REPLACE (node_no AS left_no) FROM study_nodes) AS l
        USING (run_id, recipe, tree_no, left_no)
    JOIN study_nodes AS r USING (run_id, recipe, tree_no)
    WHERE r.node_no = node.right_no
),
useful AS (
    SELECT *, sum(gain) OVER (PARTITION BY run_id, recipe, tree_no) AS total
    FROM cuts
    QUALIFY total > 0
)
SELECT run_id, recipe, feature, count(*) AS n_cuts, sum(gain / total / n_trees) AS split_gain_share
FROM (SELECT *, count(DISTINCT tree_no) OVER (PARTITION BY run_id, recipe) AS n_trees FROM useful)
GROUP BY ALL
