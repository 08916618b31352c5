WITH RECURSIVE walk AS (
    SELECT *, []::VARCHAR[] AS tests FROM study_nodes WHERE node_no = 0
    UNION ALL
    SELECT
        child.*,
        list_append(tests, printf(
            '%s %s %.6f',
            walk.cut_column,
            CASE WHEN child.node_no = walk.left_no THEN '<=' ELSE '>' END,
            walk.threshold
        ))
    FROM walk JOIN study_nodes AS child USING (run_id, recipe, tree_no)
    WHERE child.node_no IN (walk.left_no, walk.right_no)
)
SELECT
    run_id, recipe, tree_no, node_no,
    len(tests)::INTEGER AS depth,
    coalesce(array_to_string(tests, ' and '), '') AS rule,
    n_rows, mean_price
FROM walk
WHERE left_no = -1
