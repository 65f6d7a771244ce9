SELECT field, prefix, (row_number() OVER (PARTITION BY field, prefix ORDER BY df DESC, term))::INT AS rank, term, df
FROM (SELECT DISTINCT field, left(term, unnest([1, 2, 3, 4, 5])) AS prefix, term, df FROM index_stats)
QUALIFY rank <= 10
