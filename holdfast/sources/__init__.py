"""Schema definitions, table and text file readers, and the job output writer."""
