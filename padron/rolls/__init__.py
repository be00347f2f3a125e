"""Processing for the 1895 census rolls, where family membership must be inferred from line order."""
