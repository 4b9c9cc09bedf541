"""DataFrame -> DataFrame operators for every stage of the pipeline."""
