JOIN {{ranges}} ON DATE '2026-07-01' - dt BETWEEN 0 AND recent_days - 1
