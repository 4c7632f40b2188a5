SELECT sales_territory_key, sales_region, country, continent FROM territories
