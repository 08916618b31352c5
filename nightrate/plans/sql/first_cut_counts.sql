WITH counts AS (
    SELECT
        run_id, recipe, split_part(cut_column, '=', 1) AS feature,
        count(*)::INTEGER AS n_trees, min(tree_no) AS first_tree
    FROM study_nodes
    WHERE node_no = 0 AND left_no <> -1 AND recipe IN ('bagging', 'forest')
    GROUP BY ALL
)
SELECT
    run_id,
    recipe,
    (row_number() OVER (PARTITION BY run_id, recipe ORDER BY n_trees DESC, first_tree))::INTEGER
        AS cut_rank,
    feature,
    n_trees,
    n_trees / sum(n_trees) OVER (PARTITION BY run_id, recipe) AS share
FROM counts
QUALIFY cut_rank <= 4
