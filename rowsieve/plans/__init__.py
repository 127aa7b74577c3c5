"""Jobs: entity cleaning, audits, views, the load pipeline and serving."""
