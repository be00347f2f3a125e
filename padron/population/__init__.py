"""The 1895 population census: professions, birthplaces, and child literacy, schooling and employment."""
