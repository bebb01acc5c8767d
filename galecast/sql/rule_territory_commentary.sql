-- needs: enriched_location_master, territory_evaluation, rule_risk_classifications
-- Each county's territory report, written field by field from the rules.
WITH f AS (
  SELECT p.county_fips, p.county_name, p.state, p.preliminary_risk_classification AS zone,
         'Worst event $' || worst_case_event || ', '
           || CASE WHEN p.total_historical_damage = 0 THEN 0
                   ELSE (200 * worst_case_event + p.total_historical_damage) // (2 * p.total_historical_damage) END
           || '% of $' || p.total_historical_damage AS loss_factor,
         total_historical_events || ' events, ' || frequency_class AS frequency_factor,
         trajectory || ', $' || recent_5yr_damage || ' of $' || p.total_historical_damage || ' recent' AS trend_factor,
         printf('%.3f', rating_factor) AS rating,
         value_limit || ', ' || attachment || ', ' || appetite AS strategy,
         risk_score, printf('%.3f', premium_factor) AS premium
  FROM enriched_location_master p
  JOIN territory_evaluation t USING (county_fips, county_name, state)
  JOIN rule_risk_classifications c USING (county_fips, county_name, state)
)
SELECT county_fips, county_name, state, zone, loss_factor, frequency_factor, trend_factor, rating, strategy,
       concat_ws(chr(10), 'County: ' || county_name || ', ' || state, 'Classification: ' || zone, 'Loss: ' || loss_factor,
                 'Frequency: ' || frequency_factor, 'Trend: ' || trend_factor, 'Rating: ' || rating,
                 'Strategy: ' || strategy, 'Score: ' || risk_score, 'Premium: ' || premium) AS report
FROM f
