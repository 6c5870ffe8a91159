SELECT unnest(['p50', 'p90', 'p99', 'p99.9', 'p99.99']) AS percentile,
    unnest(quantile_cont(length(description), [0.5, 0.9, 0.99, 0.999, 0.9999])) AS description_length
FROM vacancies
