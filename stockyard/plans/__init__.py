"""Multi-step jobs built from the operators: the star schema and reports,
the gated warehouse run, extraction and loading, market analytics, request-log
reports and profile histories."""
