-- The census records of people who moved for work.
SELECT * FROM migration_records
WHERE lower(reason_for_migration) IN ('work/employment', 'business', 'employment', 'work')
