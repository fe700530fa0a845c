"""DataFrame -> DataFrame steps: decode, filter, de-duplicate, fan out, sessionise, score."""
