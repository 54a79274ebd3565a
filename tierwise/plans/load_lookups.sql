SELECT lookup_id, kind, lookup_name, lookup_detail
FROM lookups
WHERE kind = 'category' AND length(lookup_name) <= 50 AND length(lookup_detail) <= 320
   OR kind = 'reaction_type' AND length(lookup_name) <= 30 AND length(lookup_detail) <= 10
