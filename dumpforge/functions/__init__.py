"""Column expressions shared by the jobs (timestamps, integers, tags, links, XML text)."""
