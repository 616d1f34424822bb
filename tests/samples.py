"""Hand-written TransXChange documents for the tests.

All names, codes and times are made up for the tests. ``GOLDEN`` covers two
lines, two areas, a two-section pattern, a stop without coordinates, a used and
an ignored run-time override, a journey over midnight, a line ref ending in ':',
carried seconds and a holiday-only journey.
"""

GOLDEN = """<?xml version="1.0" encoding="UTF-8"?>
<TransXChange xmlns="http://www.transxchange.org.uk/" FileName="exports\\acme:7.xml" SchemaVersion="2.4" RevisionNumber="3" ModificationDateTime="2024-01-01T10:00:00">
  <StopPoints>
    <AnnotatedStopPointRef><StopPointRef>0100AAA</StopPointRef><CommonName>Harbour</CommonName><Location><Longitude>-2.60</Longitude><Latitude>51.45</Latitude></Location></AnnotatedStopPointRef>
    <AnnotatedStopPointRef><StopPointRef>0100BBB</StopPointRef><CommonName>Market</CommonName></AnnotatedStopPointRef>
    <AnnotatedStopPointRef><StopPointRef>0170CCC</StopPointRef><CommonName>Mill Lane</CommonName><Location><Longitude>-2.55</Longitude><Latitude>51.50</Latitude></Location></AnnotatedStopPointRef>
    <AnnotatedStopPointRef><StopPointRef>0170DDD</StopPointRef><CommonName>Hilltop</CommonName><Location><Longitude>-2.50</Longitude><Latitude>51.53</Latitude></Location></AnnotatedStopPointRef>
  </StopPoints>
  <JourneyPatternSections>
    <JourneyPatternSection id="S1">
      <JourneyPatternTimingLink id="L1"><From SequenceNumber="1"><StopPointRef>0100AAA</StopPointRef></From><To SequenceNumber="2"><StopPointRef>0100BBB</StopPointRef></To><RunTime>PT5M</RunTime></JourneyPatternTimingLink>
      <JourneyPatternTimingLink id="L2"><From SequenceNumber="2"><StopPointRef>0100BBB</StopPointRef></From><To SequenceNumber="3"><StopPointRef>0170CCC</StopPointRef></To><RunTime>PT0S</RunTime></JourneyPatternTimingLink>
    </JourneyPatternSection>
    <JourneyPatternSection id="S2">
      <JourneyPatternTimingLink id="L3"><From SequenceNumber="3"><StopPointRef>0170CCC</StopPointRef></From><To SequenceNumber="4"><StopPointRef>0170DDD</StopPointRef></To><RunTime>PT10M30S</RunTime></JourneyPatternTimingLink>
    </JourneyPatternSection>
    <JourneyPatternSection id="S3">
      <JourneyPatternTimingLink id="L4"><From SequenceNumber="1"><StopPointRef>0170DDD</StopPointRef></From><To SequenceNumber="2"><StopPointRef>0100AAA</StopPointRef></To><RunTime>PT20M30S</RunTime></JourneyPatternTimingLink>
    </JourneyPatternSection>
  </JourneyPatternSections>
  <Operators>
    <Operator id="O1"><NationalOperatorCode>ACME</NationalOperatorCode><OperatorCode>AC</OperatorCode><OperatorShortName>Acme</OperatorShortName><TradingName>Acme Buses</TradingName><LicenceNumber>PB0000001</LicenceNumber></Operator>
  </Operators>
  <Services>
    <Service>
      <ServiceCode>PB0000001:7</ServiceCode>
      <Lines><Line id="ACME:PB0000001:7:7"><LineName>7</LineName></Line><Line id="ACME:PB0000001:7:7A:"><LineName>7A</LineName></Line></Lines>
      <OperatingPeriod><StartDate>2024-01-01</StartDate><EndDate>2024-06-30</EndDate></OperatingPeriod>
      <OperatingProfile><RegularDayType><DaysOfWeek><Monday/><Tuesday/><Wednesday/><Thursday/><Friday/></DaysOfWeek></RegularDayType></OperatingProfile>
      <RegisteredOperatorRef>O1</RegisteredOperatorRef>
      <PublicUse>true</PublicUse>
      <StandardService>
        <Origin>Harbour</Origin><Destination>Hilltop</Destination>
        <JourneyPattern id="JP1"><DestinationDisplay>Hilltop</DestinationDisplay><Direction>outbound</Direction><RouteRef>R1</RouteRef><JourneyPatternSectionRefs>S1</JourneyPatternSectionRefs><JourneyPatternSectionRefs>S2</JourneyPatternSectionRefs></JourneyPattern>
        <JourneyPattern id="JP2"><DestinationDisplay>Mill Lane</DestinationDisplay><Direction>outbound</Direction><RouteRef>R2</RouteRef><JourneyPatternSectionRefs>S1</JourneyPatternSectionRefs></JourneyPattern>
        <JourneyPattern id="JP3"><DestinationDisplay>Harbour</DestinationDisplay><Direction>inbound</Direction><RouteRef>R3</RouteRef><JourneyPatternSectionRefs>S3</JourneyPatternSectionRefs></JourneyPattern>
      </StandardService>
    </Service>
  </Services>
  <VehicleJourneys>
    <VehicleJourney>
      <Operational><TicketMachine><JourneyCode>0800</JourneyCode></TicketMachine></Operational>
      <VehicleJourneyCode>VJ1</VehicleJourneyCode><ServiceRef>PB0000001:7</ServiceRef><LineRef>ACME:PB0000001:7:7</LineRef><JourneyPatternRef>JP1</JourneyPatternRef><DepartureTime>08:00:00</DepartureTime>
      <VehicleJourneyTimingLink><JourneyPatternTimingLinkRef>L1</JourneyPatternTimingLinkRef><RunTime>PT9M</RunTime></VehicleJourneyTimingLink>
      <VehicleJourneyTimingLink><JourneyPatternTimingLinkRef>L2</JourneyPatternTimingLinkRef><RunTime>PT4M</RunTime></VehicleJourneyTimingLink>
    </VehicleJourney>
    <VehicleJourney>
      <OperatingProfile><RegularDayType><DaysOfWeek><Friday/><Monday/><Wednesday/></DaysOfWeek></RegularDayType></OperatingProfile>
      <VehicleJourneyCode>VJ2</VehicleJourneyCode><ServiceRef>PB0000001:7</ServiceRef><LineRef>ACME:PB0000001:7:7A:</LineRef><JourneyPatternRef>JP2</JourneyPatternRef><DepartureTime>23:58:00</DepartureTime>
    </VehicleJourney>
    <VehicleJourney>
      <OperatingProfile><RegularDayType><HolidaysOnly/></RegularDayType><BankHolidayOperation><DaysOfOperation><GoodFriday/><BoxingDay/></DaysOfOperation></BankHolidayOperation></OperatingProfile>
      <VehicleJourneyCode>VJ3</VehicleJourneyCode><ServiceRef>PB0000001:7</ServiceRef><LineRef>ACME:PB0000001:7:7</LineRef><JourneyPatternRef>JP3</JourneyPatternRef><DepartureTime>09:00:45</DepartureTime>
    </VehicleJourney>
  </VehicleJourneys>
</TransXChange>
"""

SERVICE_PROFILE = (
    "<OperatingProfile><RegularDayType><DaysOfWeek><Monday/><Tuesday/><Wednesday/><Thursday/><Friday/>"
    "</DaysOfWeek></RegularDayType></OperatingProfile>"
)


def variant(*pairs: tuple[str, str]) -> str:
    """The golden document with each (old, new) text replacement applied."""
    text = GOLDEN
    for old, new in pairs:
        assert old in text, old
        text = text.replace(old, new)
    return text
