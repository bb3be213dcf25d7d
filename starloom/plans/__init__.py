"""DataFrame plans of the listing star schema, its reports, quality checks and outlet history."""
