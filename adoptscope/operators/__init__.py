"""DataFrame -> DataFrame operators: visit features, the adoption rule, cohorts, profiles, quality."""
