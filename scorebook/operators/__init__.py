"""DataFrame -> DataFrame transformations, composable with ``df.transform``."""
