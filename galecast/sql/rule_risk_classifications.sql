-- needs: enriched_location_master
-- Risk score, tier, confidence, primary hazard and premium factor by the classification rules.
WITH b AS (
  SELECT *,
         CASE WHEN total_historical_damage >= 1e9 THEN 3 WHEN total_historical_damage >= 1e8 THEN 2
              WHEN total_historical_damage >= 1e7 THEN 1 WHEN total_historical_damage IS NOT NULL THEN 0 END AS dband,
         CASE WHEN total_historical_events >= 1000 THEN 3 WHEN total_historical_events >= 500 THEN 2
              WHEN total_historical_events >= 100 THEN 1 WHEN total_historical_events IS NOT NULL THEN 0 END AS fband
  FROM enriched_location_master
), s AS (
  SELECT *, CAST(least(100, [25, 45, 65, 85][dband + 1]
                     + CASE WHEN total_historical_events > 1000 THEN 10 ELSE 0 END
                     + CASE WHEN volatility_category = 'HIGH_VOLATILITY' THEN 10 ELSE 0 END
                     + CASE WHEN current_activity_level > 10 THEN 5 ELSE 0 END
                     - CASE WHEN current_activity_level = 0 THEN 5 ELSE 0 END) AS BIGINT) AS risk_score
  FROM b
), t AS (
  SELECT *, CASE WHEN risk_score >= 80 THEN 'EXTREME' WHEN risk_score >= 60 THEN 'HIGH'
                 WHEN risk_score >= 40 THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier
  FROM s
)
SELECT county_fips, county_name, state, total_historical_damage, risk_score, risk_tier,
       CAST(CASE abs(dband - fband) WHEN 0 THEN 0.9 WHEN 1 THEN 0.7 ELSE 0.5 END AS DOUBLE) AS confidence_level,
       CASE WHEN total_historical_events >= 1000 THEN 'HAIL'
            WHEN total_historical_events < 100 AND total_historical_damage >= 1e9 THEN 'HURRICANE'
            WHEN total_historical_events >= 500 AND volatility_category = 'HIGH_VOLATILITY' THEN 'SEVERE_STORM'
            WHEN total_historical_events BETWEEN 100 AND 499 AND volatility_category = 'LOW_VOLATILITY' THEN 'FLOOD'
            ELSE 'MIXED_PERILS' END AS primary_hazard,
       CAST(lo AS DOUBLE) + (CAST(hi AS DOUBLE) - CAST(lo AS DOUBLE))
         * CASE volatility_category WHEN 'HIGH_VOLATILITY' THEN 0.75e0
                                    WHEN 'MODERATE_VOLATILITY' THEN 0.5e0 ELSE 0.25e0 END AS premium_factor
FROM t JOIN (VALUES ('EXTREME', 3.0, 5.0), ('HIGH', 2.0, 3.0), ('MEDIUM', 1.2, 2.0), ('LOW', 0.5, 1.2)) r(tier, lo, hi)
  ON r.tier = t.risk_tier
