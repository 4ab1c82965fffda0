SELECT * FROM route_enrichment
