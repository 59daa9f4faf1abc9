WITH RECURSIVE descent AS (
    SELECT order_proc_id, order_proc_id AS root_order_id, 0 AS chain_depth,
           if(parent_order_id IS NULL, 'complete', 'broken') AS chain_state
    FROM order_proc WHERE parent_order_id IS NULL OR parent_order_id NOT IN (SELECT order_proc_id FROM order_proc)
    UNION ALL
    SELECT o.order_proc_id, root_order_id, chain_depth + 1, chain_state
    FROM descent d JOIN order_proc o ON o.parent_order_id = d.order_proc_id
)
SELECT order_proc_id, root_order_id, chain_depth, ifnull(chain_state, 'loop') AS chain_state
FROM order_proc LEFT JOIN descent USING (order_proc_id)
