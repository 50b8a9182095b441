"""DataFrame-to-DataFrame operators of the normalizer and its reports."""
