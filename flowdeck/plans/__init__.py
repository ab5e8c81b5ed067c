"""Plans: dataflows of named steps and the workflow documents that declare them."""
