"""Plans: the star builds, the reports, the warehouse and the ETL runs built on them."""
