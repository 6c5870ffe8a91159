SELECT user_id,
    list_resize([vacancy[3:]::BIGINT + 1 FOR vacancy IN vacancy_ids], 64, 0) AS padded_codes,
    n_vectors::INTEGER AS n_vectors,
    [value / 64 FOR value IN total] AS pooled
FROM history_sums
