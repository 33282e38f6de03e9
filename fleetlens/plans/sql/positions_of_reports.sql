-- Task 1 over a relation named "reports". Going through text rounds decimal halves away from zero.
SELECT *, printf(
    'id: %s | vtype: %2d | ltype: %2d | lat: %.4f | lng: %.4f | bearing: %5.1f | lineid: %4d | routeid: %5d | '
    || 'delay: %4.1f | lastupdate: %s | ',
    lpad(id, greatest(6, length(id))::INTEGER, ' '), vtype, ltype,
    lat::VARCHAR::DECIMAL(30, 4)::DOUBLE, lng::VARCHAR::DECIMAL(30, 4)::DOUBLE,
    bearing::VARCHAR::DECIMAL(30, 1)::DOUBLE, lineid, routeid, delay::VARCHAR::DECIMAL(30, 1)::DOUBLE,
    strftime(epoch_ms(lastupdate), '%Y-%m-%d %H:%M:%S')) AS line
FROM reports
WHERE lat BETWEEN 41.68 AND 41.72 AND lng BETWEEN -36.23 AND -36.17
