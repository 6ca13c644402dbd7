select n.n_name as nation, year(o.o_orderdate) as year, p.p_brand as brand,
       grouping(n.n_name) = 1 as all_nations, grouping(year(o.o_orderdate)) = 1 as all_years, grouping(p.p_brand) = 1 as all_brands,
       count(*) as lines, coalesce(sum(l.l_extendedprice * (1 - l.l_discount)), 0)::double as revenue
from lineitem l
left join orders o on l.l_orderkey = o.o_orderkey
left join customer c on o.o_custkey = c.c_custkey
left join nation n on c.c_nationkey = n.n_nationkey
left join part p on l.l_partkey = p.p_partkey
group by cube (n.n_name, year(o.o_orderdate), p.p_brand)
