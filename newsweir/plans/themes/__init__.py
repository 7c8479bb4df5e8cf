"""Theme statistics that help curators identify informative and co-occurring themes."""
