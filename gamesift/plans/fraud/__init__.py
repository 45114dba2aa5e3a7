"""Player fraud scoring and maintenance of the suspect and fraudster lists."""
