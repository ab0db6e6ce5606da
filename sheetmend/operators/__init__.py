"""DataFrame operators for merging, cleaning and auditing tables."""
