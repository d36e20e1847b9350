"""Table operators (``DataFrame -> DataFrame``) shared by batch and streaming jobs."""
