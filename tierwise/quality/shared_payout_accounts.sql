SELECT creator_id, bank_name, bank_account,
       count(*) OVER same AS creator_count, min(creator_id) OVER same AS first_creator_id
FROM creators
WHERE rtrim(bank_account, ' ') <> ''
WINDOW same AS (PARTITION BY lower(rtrim(bank_account, ' ')))
QUALIFY creator_count > 1
