WITH members AS (
    SELECT customer_id, persona_id, axis, z
    FROM $scaled_values JOIN $persona_assignment USING (customer_id)
), moments AS (
    SELECT persona_id AS other, axis, count(*) AS size, avg(z) AS mean, var_pop(z) AS variance
    FROM members
    GROUP BY ALL
), reaches AS (
    SELECT customer_id, persona_id, other, size, sum((z - mean) ** 2 + variance) AS reach
    FROM members JOIN moments USING (axis)
    GROUP BY ALL
), sides AS (
    SELECT customer_id, persona_id,
           first(other ORDER BY reach, other) FILTER (other <> persona_id) AS next_persona_id,
           max(reach * size / (size - 1)) FILTER (other = persona_id AND size > 1) AS a,
           min(reach) FILTER (other <> persona_id) AS b
    FROM reaches
    GROUP BY ALL
)
SELECT customer_id, persona_id, next_persona_id,
       if(b IS NULL, NULL, coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS silhouette
FROM sides
