SELECT * EXCLUDE (__source_file, arrived_at, flow_type, remark, place, pairings, rejection_reason)
FROM ({{default_pairings}})
