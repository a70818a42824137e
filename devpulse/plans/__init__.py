"""Jobs: read the tables under a data folder, run the models, publish results."""
