"""DataFrame -> DataFrame building blocks; each composes with DataFrame.transform."""
