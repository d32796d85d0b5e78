"""DataFrame-to-DataFrame operators of the lending analytics.

``staging`` types the landing tables; ``metrics`` adds row-level ratios;
``rollups`` summarises history per applicant; ``features``, ``risk`` and
``decisions`` build the three marts; ``quality`` holds the data checks and
freshness; ``reports`` the portfolio reports and estimates; ``scoring`` the
default-probability model. Each ``<name>.sql`` file beside them states in
plain SQL what one relation or query returns, and ``reference`` assembles
those files into self-contained queries.
"""
