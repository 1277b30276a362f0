"""Plans composed from the operators: reports, the run-all entry point and jobs."""
