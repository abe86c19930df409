SELECT *, false AS is_new FROM ${finite_matches}
UNION ALL
SELECT * EXCLUDE (delivery_id, fetched_at), true FROM ${new_matches}
