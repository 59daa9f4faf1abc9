WITH shipped AS (
    SELECT l_orderkey, o_custkey, l_partkey, l_returnflag, l_shipdate, p_name, p_brand, p_type,
           CASE WHEN isfinite(l_quantity) THEN l_quantity END AS quantity
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey LEFT JOIN part ON p_partkey = l_partkey
), earlier AS (
    SELECT o_orderkey, shipped.* FROM orders JOIN shipped USING (o_custkey)
    WHERE l_shipdate < o_orderdate AND date_diff('month', l_shipdate, o_orderdate) <= 9
), latest_of_brand AS (
    SELECT o_orderkey, quantity FROM earlier WHERE p_brand IN ('Brand#1', 'Brand#2', 'Brand#3')
    QUALIFY row_number() OVER (PARTITION BY o_orderkey, p_brand ORDER BY l_shipdate DESC, quantity DESC NULLS LAST) = 1
), merged AS (
    SELECT o_orderkey, max(quantity) AS merged_quantity FROM latest_of_brand GROUP BY o_orderkey
), exposure AS (
    SELECT DISTINCT o_orderkey, 1 AS found FROM earlier
    WHERE starts_with(p_name, 'red') OR (p_type = 'PROMO' AND p_brand <> 'Brand#1')
), returned AS (
    SELECT l_orderkey AS o_orderkey, list(l_partkey ORDER BY l_partkey) AS parts FROM shipped
    WHERE l_returnflag = 'R' AND l_partkey IS NOT NULL GROUP BY l_orderkey
)
SELECT o_orderkey, merged_quantity, coalesce(found, 0) AS exposed, coalesce(parts, []) AS returned_parts,
       (found IS NOT NULL AND parts IS NOT NULL)::INT AS flagged
FROM orders LEFT JOIN merged USING (o_orderkey) LEFT JOIN exposure USING (o_orderkey)
LEFT JOIN returned USING (o_orderkey)
WHERE o_orderdate IS NOT NULL
