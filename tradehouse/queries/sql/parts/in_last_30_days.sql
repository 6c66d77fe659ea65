BETWEEN DATE '2026-06-02' AND DATE '2026-07-01'
