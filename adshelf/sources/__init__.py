"""Reading and writing: input tables by declared schema, CSV bound by header
name, the recommendations store with its staged upsert, and ad-hoc SQL."""
