SELECT DISTINCT tenant, load_date
FROM fetch_log JOIN tenants USING (tenant)
WHERE feed = 'ledger' AND http_status IN (200, 204)
