select adventure_id, adventure_name, category, difficulty, price_usd, duration_days, location, is_active
from raw_adventures
