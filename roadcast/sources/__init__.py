"""Read and write tables and files on any Hadoop-compatible file system."""
