WITH named AS (
    SELECT *, coalesce(path[-2], '_') || '.' || path[-1] AS name
    FROM profile_members WHERE json_kind != 'OBJECT'
), marked AS (
    SELECT *, (lag(path) OVER (PARTITION BY event_id, name ORDER BY place))[:len(path) - 1]
        IS DISTINCT FROM path[:len(path) - 1] AS starts_list
    FROM named
), kept AS (
    SELECT * FROM marked
    QUALIFY place >= max(place) FILTER (starts_list) OVER (PARTITION BY event_id, name)
)
SELECT event_id, name, list(text ORDER BY place) AS leaf_values FROM kept GROUP BY ALL
