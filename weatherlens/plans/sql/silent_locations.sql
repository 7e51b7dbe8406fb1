-- Enabled locations with no observation at all.
SELECT location_id, request, country FROM locations l
WHERE enabled AND NOT EXISTS (SELECT 1 FROM observations o WHERE o.id = l.location_id)
