-- uses: lineup_features
SELECT match_id, result, is_complete, feature, amount
FROM unnest(['xg_diff_5', 'xg_edge', 'passes_edge', 'pressures_edge', 'defence_edge', 'depth_edge'])
    AS names(feature)
LEFT JOIN (
    UNPIVOT (FROM lineup_features WHERE split = 'train')
    ON xg_diff_5, xg_edge, passes_edge, pressures_edge, defence_edge, depth_edge
    INTO NAME feature VALUE amount
) USING (feature)
